SELECT * EXCLUDE (order_status)
FROM pay_order
WHERE order_status = '3' AND platform_id IN ('1030', '1036', '110', '103', '1032') AND paid_amount <> 0
