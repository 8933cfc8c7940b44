SELECT * FROM order_forms WHERE opt_in = 'あり'
