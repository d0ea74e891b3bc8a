SELECT DISTINCT ON (line_id) line_id, parse_dur(jobduration) AS jobduration, parse_dur(run_time) AS run_time,
       parse_dur(setuptime) AS setuptime, parse_dur(waitingsetuptime) AS waitingsetuptime,
       parse_dur(notfeedingtime) AS notfeedingtime, parse_dur(adjustmenttime) AS adjustmenttime,
       parse_dur(dressingtime) AS dressingtime, parse_dur(toolingtime) AS toolingtime,
       parse_dur(engineeringtime) AS engineeringtime, parse_dur(maintenancetime) AS maintenancetime,
       parse_dur(buyintime) AS buyintime, parse_dur(breakshiftchangetime) AS breakshiftchangetime,
       parse_dur(idletime) AS idletime
FROM joblog_export
