WITH {parsed_bronze}
SELECT DISTINCT merchant,
       CASE WHEN merchant IN ('Amazon', 'Apple', 'Steam') THEN 'E-commerce'
            WHEN merchant IN ('Walmart', 'Target') THEN 'Retail'
            WHEN merchant = 'Local_Cafe' THEN 'Food & Beverage'
            WHEN merchant = 'Gas_Station' THEN 'Fuel' ELSE 'Other' END AS merchant_category
FROM parsed WHERE reason IS NULL
