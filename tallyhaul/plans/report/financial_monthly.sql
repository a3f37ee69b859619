SELECT * EXCLUDE (grain) FROM ($financial) WHERE grain = 'monthly'
