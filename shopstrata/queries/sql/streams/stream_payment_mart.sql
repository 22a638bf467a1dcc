FROM ${mart_payment_behavior}
