SELECT asset_id, date,
    CASE
        WHEN uncleaned.close IS NULL THEN 'ONLY_CLEANED'
        WHEN cleaned.close IS NULL THEN 'ONLY_MANUAL'
        ELSE 'CLOSE_DIFFERS'
    END AS difference,
    cleaned.close AS cleaned_close, uncleaned.close AS manual_close
FROM {{stage_prices}} AS cleaned FULL JOIN {{stage_prices_unfiltered}} AS uncleaned USING (asset_id, date)
WHERE cleaned.close IS DISTINCT FROM uncleaned.close
