SELECT * FROM accepted_log()
