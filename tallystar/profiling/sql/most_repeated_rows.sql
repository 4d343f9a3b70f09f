SELECT row_number() OVER (ORDER BY copies DESC, record_no)::INT AS repeat_rank, copies,
       record_no AS first_record_no, customer_code, product_name, order_date, quantity, net_price
FROM copy_groups QUALIFY repeat_rank <= 5
