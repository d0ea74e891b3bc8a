SELECT id, machine_id, maintenance_time_ma7, efficiency_ma7, setup_time_ma7 FROM service_frame()
