SELECT *,
    array_to_string([upper(word[1]) || lower(word[2:])
                     FOR word IN string_split(trim(region, ' '), ' ')], ' ') AS standard_region,
    round(quantity * unit_price::VARCHAR::DECIMAL(28, 12), 2) AS revenue
FROM valid_feed
