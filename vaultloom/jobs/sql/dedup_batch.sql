SELECT md5(concat_ws('|', l_orderkey, l_partkey, l_suppkey)) AS lk_order_part_supplier,
       md5(l_orderkey::VARCHAR) AS hk_order, md5(l_partkey::VARCHAR) AS hk_part,
       md5(l_suppkey::VARCHAR) AS hk_supplier, l_linenumber, l_shipdate AS ldts,
       count(*) OVER (PARTITION BY l_orderkey, l_partkey, l_suppkey) AS source_rows
FROM lineitem
WHERE l_partkey IS NOT NULL AND l_suppkey IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY l_orderkey, l_partkey, l_suppkey
                           ORDER BY l_shipdate NULLS LAST, l_linenumber NULLS LAST) = 1
