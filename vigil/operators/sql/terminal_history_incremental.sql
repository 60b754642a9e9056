SELECT * FROM terminal_hist
