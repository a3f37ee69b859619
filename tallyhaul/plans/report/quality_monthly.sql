SELECT * EXCLUDE (grain) FROM ($quality) WHERE grain = 'monthly'
