SELECT min(birthdate) AS oldest_birthdate, 2026 - year(oldest_birthdate) AS oldest_age,
    max(birthdate) AS youngest_birthdate, 2026 - year(youngest_birthdate) AS youngest_age
FROM gold_dim_customers
