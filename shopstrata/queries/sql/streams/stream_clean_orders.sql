FROM ${clean_orders}
