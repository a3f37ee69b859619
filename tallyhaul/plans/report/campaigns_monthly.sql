SELECT * EXCLUDE (grain) FROM ($campaigns) WHERE grain = 'monthly'
