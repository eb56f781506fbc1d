WITH order_log AS ($stored_orders) FROM ($order_outcomes)
