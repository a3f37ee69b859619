SELECT * EXCLUDE (grain) FROM ($failed_reasons) WHERE grain = 'monthly'
