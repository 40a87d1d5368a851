SELECT o_orderstatus, count(*) AS orders FROM orders GROUP BY o_orderstatus
