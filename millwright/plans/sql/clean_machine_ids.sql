SELECT DISTINCT machine, clean_machine(machine) AS machine_id FROM joblog WHERE machine IS NOT NULL
