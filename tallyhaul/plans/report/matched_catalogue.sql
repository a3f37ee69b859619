SELECT * FROM stores_dim WHERE (country_code, group_name) = ('ua', 'PARTNER_A')
