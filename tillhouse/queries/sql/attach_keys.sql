SELECT * EXCLUDE (amount) FROM {keyed_sales}
