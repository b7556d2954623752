{to_bronze_rows}
