SELECT row_no, invalid_quantity, invalid_unit_price, invalid_date, invalid_region, unknown_product,
    duplicate_order_id, non_positive_revenue, is_valid
FROM checked_records
