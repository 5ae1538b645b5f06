SELECT * FROM sensor_meta
