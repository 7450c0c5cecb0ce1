-- uses: labelled_rows
SELECT id, date, month, flight_id, app_name, model, surface_group, channel, format, format_group, bp_format,
       billing_format, measure, billable_units, platform_share, is_paid
FROM labelled_rows
