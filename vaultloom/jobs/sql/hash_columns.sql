SELECT o_orderkey,
       md5(array_to_string([coalesce(cell, 'None') FOR cell IN cells], '|')) AS default_hash,
       md5(array_to_string([coalesce(cell, 'nan') FOR cell IN cells], ';')) AS custom_hash
FROM (
    SELECT o_orderkey,
           [o_custkey::VARCHAR, o_orderpriority, o_totalprice::VARCHAR,
            strftime(o_orderdate, '%Y-%m-%d %H:%M:%S.%f'),
            CASE WHEN o_orderstatus = 'F' THEN 'True' WHEN o_orderstatus <> 'F' THEN 'False' END] AS cells
    FROM orders
)
