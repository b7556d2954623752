SELECT DISTINCT merchant,
       CASE WHEN merchant IN ('Amazon', 'Apple', 'Steam') THEN 'E-commerce'
            WHEN merchant = 'Local_Cafe' THEN 'Food & Beverage' ELSE 'Other' END AS merchant_category
FROM bronze_typed WHERE merchant IS NOT NULL
