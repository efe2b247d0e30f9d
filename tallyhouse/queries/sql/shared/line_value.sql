quantity * unit_price::DECIMAL(24, 2)
