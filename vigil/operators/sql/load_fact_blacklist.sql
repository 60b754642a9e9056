SELECT * FROM bl_fact
