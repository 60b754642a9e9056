SELECT event_dt, passport, fio, phone, event_type, report_dt FROM report
