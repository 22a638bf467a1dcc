FROM ${mart_seller_performance}
