SELECT * EXCLUDE (grain) FROM ($failed_orders) WHERE grain = 'monthly'
