"""Explicit schemas for the raw feeds. Columns missing from older files are read as null."""

from __future__ import annotations

from tallyhouse.functions.arithmetic import MONEY_TYPE

_ADDRESS_TYPE = (
    "STRUCT<province: STRING, district: STRING, ward: STRING, country: STRING>"
)
_FILE_METADATA_SCHEMA = "source_file STRING, ingested_at TIMESTAMP, row_no INT"

SETTING_SECTION_SCHEMAS = {
    "order_source": """
        source_code STRING, source_name STRING, channel_format STRING, per_branch BOOLEAN, mapping_tag STRING""",
    "branch": "branch_code STRING, branch_name STRING",
    "mapping": "list_name STRING, from_text STRING, to_text STRING",
    "label_rule": """
        layer STRING, topic STRING, rule_id STRING, priority INT, label STRING, feature STRING, op STRING,
        operand STRING, operand_to STRING, enabled BOOLEAN""",
    "regimen": "sku STRING, days_per_unit INT, buffer DOUBLE, lead_days INT, journey BOOLEAN",
    "sku_alias": "sku STRING, base_sku STRING, units INT",
    "overhead_class": """
        account STRING, treatment STRING, pool STRING, base_metric STRING, valid_from DATE, valid_to DATE""",
    "budget": """
        line_name STRING, account STRING, plan_month DATE, direction STRING, item_type STRING, planned BIGINT,
        goal BIGINT, goal_month DATE""",
    "cash_policy": "priority INT, fund STRING, rule_type STRING, amount BIGINT, valid_from DATE, valid_to DATE",
    "campaign": """
        campaign STRING, priority INT, is_active BOOLEAN, valid_from DATE, valid_to DATE, voucher_code STRING,
        targeting STRING""",
}

FEED_SCHEMAS = {
    "order_versions": f"""
        record_id BIGINT, order_id BIGINT, ingest_method STRING, loaded_at TIMESTAMP, event_id BIGINT,
        event_at TIMESTAMP, modified_on TIMESTAMP, created_on TIMESTAMP, completed_on TIMESTAMP, order_code STRING,
        status STRING, payment_status STRING, fulfillment_status STRING, packed_status STRING,
        received_status STRING, customer_id BIGINT, source_code STRING, branch_code STRING, seller_email STRING,
        total {MONEY_TYPE}, total_discount {MONEY_TYPE}, total_tax {MONEY_TYPE}, coupon_code STRING, tags ARRAY<STRING>,
        note STRING, ship_to {_ADDRESS_TYPE}, bill_to {_ADDRESS_TYPE},
        line_items ARRAY<STRUCT<
            line_id: BIGINT, sku: STRING, quantity: INT, price: {MONEY_TYPE}, discount: {MONEY_TYPE}, amount: {MONEY_TYPE}>>,
        discounts ARRAY<STRUCT<reason: STRING, rate: DOUBLE, amount: {MONEY_TYPE}>>,
        payments ARRAY<STRUCT<pay_method: STRING, status: STRING, amount: {MONEY_TYPE}>>,
        shipments ARRAY<STRUCT<tracking_code: STRING, carrier: STRING, status: STRING, shipped_on: TIMESTAMP>>""",
    "customer_versions": f"""
        record_id BIGINT, customer_id BIGINT, ingest_method STRING, loaded_at TIMESTAMP, modified_on TIMESTAMP,
        created_on TIMESTAMP, customer_code STRING, full_name STRING, phone STRING, email STRING,
        group_code STRING, status STRING, loyalty_points INT, tags ARRAY<STRING>, addresses ARRAY<{_ADDRESS_TYPE}>,
        contacts ARRAY<STRUCT<full_name: STRING, phone: STRING>>, notes ARRAY<STRING>""",
    "product_versions": f"""
        record_id BIGINT, product_id BIGINT, ingest_method STRING, loaded_at TIMESTAMP, observed_at TIMESTAMP,
        modified_on TIMESTAMP, product_name STRING, brand STRING, category STRING,
        variants ARRAY<STRUCT<
            sku: STRING, pack_root_sku: STRING, pack_quantity: INT,
            prices: ARRAY<STRUCT<price_list: STRING, price: {MONEY_TYPE}, price_incl_tax: {MONEY_TYPE}>>,
            stock: ARRAY<STRUCT<
                branch_code: STRING, on_hand: INT, reserved: INT, min_qty: INT, max_qty: INT,
                unit_cost: {MONEY_TYPE}>>>>""",
    "stock_moves": """
        move_hash STRING, loaded_at TIMESTAMP, issued_at TIMESTAMP, document_code STRING, trans_type INT,
        sku STRING, branch_code STRING, import_quantity DOUBLE, export_quantity DOUBLE, cost_amount DOUBLE,
        onhand DOUBLE, unit_cost DOUBLE""",
    "invoice_lines": f"""
        voucher_no STRING, line_no INT, posting_date DATE, product_code STRING, is_promo BOOLEAN, quantity BIGINT,
        revenue_gross BIGINT, discount_amount BIGINT, cogs_account STRING, cogs_amount BIGINT, {_FILE_METADATA_SCHEMA}""",
    "payout_rows": f"""
        order_code STRING, row_kind STRING, payout_date DATE, paid_amount BIGINT, refund_amount BIGINT,
        shipping_net BIGINT, fixed_fee BIGINT, payment_fee BIGINT, affiliate_fee BIGINT, vat_tax BIGINT,
        income_tax BIGINT, infra_fee BIGINT, voucher_fee BIGINT, adjustment_type STRING, adjustment_amount BIGINT,
        {_FILE_METADATA_SCHEMA}""",
    "journal_lines": f"""
        account STRING, posting_date DATE, voucher_no STRING, offset_account STRING, description STRING,
        debit BIGINT, credit BIGINT, debit_balance BIGINT, credit_balance BIGINT, opening_balance BIGINT,
        {_FILE_METADATA_SCHEMA}""",
    "sheet_rows": "source_file STRING, sheet STRING, row_no INT, cells ARRAY<STRING>",
    "inbound_messages": "msg_id BIGINT, feed STRING, entity_type STRING, received_at TIMESTAMP, body STRING",
    "entity_log": """
        record_id BIGINT, entity_type STRING, entity_id STRING, ingest_method STRING, loaded_at TIMESTAMP,
        event_at TIMESTAMP, payload STRING""",
    "crm_records": """
        record_id BIGINT, kind STRING, item_id BIGINT, customer_id BIGINT, staff_email STRING,
        created_at TIMESTAMP, updated_at TIMESTAMP, status STRING, origin STRING, channel STRING, outcome STRING,
        duration_s INT, task_id BIGINT, order_ref STRING, priority INT, due_at TIMESTAMP, completed_at TIMESTAMP,
        action_types ARRAY<STRING>, tag STRING, into_customer_id BIGINT, body STRING""",
    "scoped_targets": """
        target_id BIGINT, cycle_start DATE, cycle_end DATE, metric STRING, branch STRING, staff STRING, sku STRING,
        team STRING, channel STRING, target_value BIGINT""",
    "config_rows": "config_no BIGINT, "
    + ", ".join(
        f"{section} STRUCT<{fields}>"
        for section, fields in SETTING_SECTION_SCHEMAS.items()
    ),
}

# All other feeds, such as marketplace or CRM data, are optional. A missing one is read as an empty DataFrame.
REQUIRED_FEEDS = ("order_versions", "config_rows")
