-- One row per CRM item, from its newest version.
SELECT *, nullif(lower(trim(staff_email, ' ')), '') AS staff, timezone('Etc/GMT-7', created_at)::DATE AS created_date
FROM crm_records
QUALIFY row_number() OVER (PARTITION BY kind, item_id ORDER BY updated_at DESC, record_id DESC) = 1
