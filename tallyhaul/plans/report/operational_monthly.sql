SELECT * EXCLUDE (grain) FROM ($operational) WHERE grain = 'monthly'
