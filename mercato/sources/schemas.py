"""Declared schemas of the raw feeds.

Each feed is read with its declared ``StructType`` rather than an inferred one,
so a drifted upstream file fails loudly at the scan instead of changing types
downstream. Timestamps are UTC instants; money is ``decimal(18,2)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()
L = T.LongType()
B = T.BooleanType()
D = T.DoubleType()
MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(18, 6)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_CONTEXT = [
    ("context_page_referrer", S),
    ("context_ip", S),
    ("context_user_agent", S),
    ("context_campaign_term", S),
    ("context_campaign_content", S),
    ("context_campaign_medium", S),
    ("context_campaign_name", S),
    ("context_campaign_source", S),
]

WEB_PAGES = _struct(
    ("id", S),
    ("received_at", TS),
    ("anonymous_id", S),
    ("user_id", S),
    ("url", S),
    ("path", S),
    ("search", S),
    ("context_page_title", S),
    *_CONTEXT,
    ("uuid_ts", TS),
)

WEB_TRACKS = _struct(
    ("id", S),
    ("received_at", TS),
    ("original_timestamp", TS),
    ("anonymous_id", S),
    ("user_id", S),
    ("event", S),
    ("event_text", S),
    ("context_page_url", S),
    ("context_page_path", S),
    ("context_page_search", S),
    *_CONTEXT,
    ("order_id", S),
    ("checkout_id", S),
    ("products", S),
    ("context_external_ids", S),
    ("currency", S),
    ("coupon", S),
    ("presentment_amount", MONEY),
    ("subtotal", MONEY),
    ("tax", MONEY),
    ("shipping", MONEY),
    ("discount", MONEY),
    ("total", MONEY),
    ("uuid_ts", TS),
)

ADJUSTMENT = _struct(("adjustment_id", L), ("kind", S), ("amount", MONEY), ("tax_amount", MONEY))
TRANSACTION = _struct(
    ("transaction_id", L),
    ("refund_id", L),
    ("kind", S),
    ("status", S),
    ("gateway", S),
    ("currency", S),
    ("created_timestamp", TS),
    ("amount", MONEY),
    ("exchange_rate", RATE),
)

SHOP_ORDERS = _struct(
    ("order_id", L),
    ("order_number", L),
    ("customer_id", L),
    ("email", S),
    ("created_timestamp", TS),
    ("updated_timestamp", TS),
    ("cancelled_timestamp", TS),
    ("financial_status", S),
    ("is_test_order", B),
    ("currency", S),
    ("billing_address_city", S),
    ("billing_address_country_code", S),
    ("landing_site_base_url", S),
    ("referring_site", S),
    ("subtotal_price", MONEY),
    ("total_tax", MONEY),
    ("total_discounts", MONEY),
    ("total_price", MONEY),
    ("tags", T.ArrayType(S)),
    ("adjustments", T.ArrayType(ADJUSTMENT)),
    ("transactions", T.ArrayType(TRANSACTION)),
)

TAX_LINE = _struct(("index", L), ("title", S), ("price", MONEY), ("rate", D))
LINE_REFUND = _struct(
    ("refund_id", L),
    ("created_timestamp", TS),
    ("quantity", L),
    ("subtotal", MONEY),
    ("total_tax", MONEY),
)

SHOP_ORDER_LINES = _struct(
    ("order_line_id", L),
    ("order_id", L),
    ("product_id", L),
    ("variant_id", L),
    ("sku", S),
    ("title", S),
    ("variant_title", S),
    ("vendor", S),
    ("is_gift_card", B),
    ("quantity", L),
    ("price", MONEY),
    ("total_discount", MONEY),
    ("tax_lines", T.ArrayType(TAX_LINE)),
    ("refunds", T.ArrayType(LINE_REFUND)),
)

VARIANT = _struct(("variant_id", L), ("title", S), ("sku", S), ("price", MONEY))
SHOP_PRODUCTS = _struct(
    ("product_id", L),
    ("title", S),
    ("handle", S),
    ("product_type", S),
    ("vendor", S),
    ("status", S),
    ("body_html", S),
    ("created_timestamp", TS),
    ("updated_timestamp", TS),
    ("variants", T.ArrayType(VARIANT)),
)

SHOP_CUSTOMERS = _struct(
    ("customer_id", L),
    ("email", S),
    ("first_name", S),
    ("last_name", S),
    ("phone", S),
    ("account_state", S),
    ("accepts_marketing", B),
    ("verified_email", B),
    ("default_country_code", S),
    ("created_timestamp", TS),
    ("updated_timestamp", TS),
    ("tags", T.ArrayType(S)),
)

AD_CAMPAIGN_LOADS = _struct(
    ("ad_campaign_id", S),
    ("ad_campaign_name", S),
    ("ad_campaign_status", S),
    ("campaign_buying_type", S),
    ("ad_campaign_start_date", TS),
    ("ad_campaign_end_date", TS),
    ("budget_amount_micros", L),
    ("ad_network", S),
    ("loaded_at", TS),
)

AD_LOADS = _struct(
    ("ad_id", S),
    ("ad_name", S),
    ("ad_status", S),
    ("ad_type", S),
    ("ad_final_urls", S),
    ("ad_group_id", S),
    ("ad_group_name", S),
    ("ad_group_status", S),
    ("ad_campaign_id", S),
    ("ad_bid_type", S),
    ("ad_utm_parameters", S),
    ("ad_utm_campaign", S),
    ("ad_utm_content", S),
    ("ad_utm_medium", S),
    ("ad_utm_source", S),
    ("ad_network", S),
    ("loaded_at", TS),
)

AD_REPORT_LOADS = _struct(
    ("date_start", TS),
    ("report_level", S),
    ("ad_id", S),
    ("campaign_id", S),
    ("campaign_status", S),
    ("ad_network", S),
    ("spend", MONEY),
    ("cost_micros", L),
    ("average_cost_micros", L),
    ("budget_amount_micros", L),
    ("clicks", L),
    ("impressions", L),
    ("reach", L),
    ("unique_clicks", L),
    ("unique_impressions", L),
    ("click_assisted_conversions", L),
    ("conversions", L),
    ("engagements", L),
    ("invalid_clicks", L),
    ("average_time_on_site", D),
    ("bounce_rate", D),
    ("conversion_value", MONEY),
    ("loaded_at", TS),
)

CRM_COMPANIES = _struct(
    ("company_id", S),
    ("source", S),
    ("company_name", S),
    ("company_address", S),
    ("company_address2", S),
    ("company_city", S),
    ("company_state", S),
    ("company_country", S),
    ("company_zip", S),
    ("company_phone", S),
    ("company_website", S),
    ("company_industry", S),
    ("company_linkedin_company_page", S),
    ("company_linkedin_bio", S),
    ("company_twitterhandle", S),
    ("company_description", S),
    ("company_finance_status", S),
    ("company_currency_code", S),
    ("successor_company_id", S),
    ("company_created_date", TS),
    ("company_last_modified_date", TS),
)

CRM_CONTACTS = _struct(
    ("contact_id", S),
    ("source", S),
    ("contact_name", S),
    ("contact_email", S),
    ("contact_phone", S),
    ("contact_job_title", S),
    ("contact_company_id", S),
    ("contact_address", S),
    ("contact_city", S),
    ("contact_state", S),
    ("contact_country", S),
    ("contact_postcode_zip", S),
    ("contact_is_staff", B),
    ("contact_is_active", B),
    ("contact_is_pro", B),
    ("contact_has_verified_email", B),
    ("contact_accepts_marketing", B),
    ("contact_lifetime_value", MONEY),
    ("contact_purchase_count", L),
    ("contact_sample_orders", L),
    ("contact_non_sample_orders", L),
    ("contact_created_date", TS),
    ("contact_last_modified_date", TS),
    ("loaded_at", TS),
)

CRM_DEALS = _struct(
    ("deal_id", S),
    ("company_id", S),
    ("deal_name", S),
    ("deal_pipeline_stage_id", S),
    ("deal_created_ts", TS),
    ("deal_closed_ts", TS),
    ("deal_last_modified_ts", TS),
    ("deal_amount", MONEY),
    ("deal_closed_amount_value", MONEY),
    ("contact_ids", T.ArrayType(S)),
    ("loaded_at", TS),
)

HELPDESK_CONVERSATIONS = _struct(
    ("conversation_id", L),
    ("author_id", S),
    ("assignee_id", S),
    ("message_type", S),
    ("subject", S),
    ("body", S),
    ("created_ts", TS),
    ("loaded_at", TS),
)

CONTACT_ACTIVITY = _struct(
    ("event_id", L),
    ("source", S),
    ("contact_id", S),
    ("event_ts", TS),
    ("email_address", S),
    ("ad_campaign_id", S),
    ("list_id", L),
    ("action", S),
    ("type", S),
    ("url", S),
    ("company_id", S),
    ("usage_minutes", L),
)

PROJECTS = _struct(
    ("project_id", L),
    ("company_id", S),
    ("project_name", S),
    ("started_ts", TS),
    (
        "timesheets",
        T.ArrayType(
            _struct(
                ("timesheet_id", L),
                ("billing_date", TS),
                ("hours_billed", T.DecimalType(9, 2)),
                ("hourly_cost", MONEY),
            )
        ),
    ),
)

INVOICE_LOADS = _struct(
    ("invoice_id", L),
    ("project_id", L),
    ("source", S),
    ("invoice_number", S),
    ("company_id", S),
    ("invoice_status", S),
    ("invoice_type", S),
    ("currency", S),
    ("created_ts", TS),
    ("issue_ts", TS),
    ("due_ts", TS),
    ("sent_ts", TS),
    ("paid_ts", TS),
    ("revenue_amount", MONEY),
    ("services_amount", MONEY),
    ("tax_amount", MONEY),
    ("due_amount", MONEY),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "web_pages": WEB_PAGES,
    "web_tracks": WEB_TRACKS,
    "shop_orders": SHOP_ORDERS,
    "shop_order_lines": SHOP_ORDER_LINES,
    "shop_products": SHOP_PRODUCTS,
    "shop_customers": SHOP_CUSTOMERS,
    "ad_campaign_loads": AD_CAMPAIGN_LOADS,
    "ad_loads": AD_LOADS,
    "ad_report_loads": AD_REPORT_LOADS,
    "crm_companies": CRM_COMPANIES,
    "crm_contacts": CRM_CONTACTS,
    "crm_deals": CRM_DEALS,
    "helpdesk_conversations": HELPDESK_CONVERSATIONS,
    "contact_activity": CONTACT_ACTIVITY,
    "projects": PROJECTS,
    "invoice_loads": INVOICE_LOADS,
}
