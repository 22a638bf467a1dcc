FROM ${scd2_customers}
