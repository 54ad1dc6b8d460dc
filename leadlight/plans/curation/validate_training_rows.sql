-- Fault flags per lead row.
WITH flags AS (
    SELECT record_id,
        coalesce(contacted NOT IN (0, 1), true) AS bad_label,
        prospect_id IS NULL OR lead_number IS NULL AS missing_key,
        coalesce(
            total_visits < 0 OR browse_time < 0 OR listings_per_session < 0
                OR NOT isfinite(listings_per_session),
            false
        ) AS bad_number,
        coalesce(
            '' IN (
                trim(capture_channel, ' '), trim(referral_source, ' '), trim(last_action, ' '),
                trim(final_action, ' '), trim(city, ' '), trim(country, ' '), trim(status_tag, ' ')
            ),
            false
        ) AS blank_category,
        prospect_id IS NOT NULL
            AND record_id < max(record_id) OVER (PARTITION BY prospect_id) AS superseded
    FROM leads
)
SELECT *, NOT (bad_label OR missing_key OR bad_number OR blank_category OR superseded) AS usable
FROM flags
