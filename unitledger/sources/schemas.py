"""Explicit schemas for the input tables. Avoiding schema inference keeps batch and streaming jobs consistent."""

SCHEMAS = {
    "order_lines": """
        line_id bigint, order_number bigint, order_type string, order_source string,
        booked_flag string, booked_at timestamp_ntz, account_id bigint, bill_site_id bigint,
        ship_site_id bigint, end_account_id bigint, currency string, ledger_currency string,
        po_number string, stocking_flag string, payment_term string, line_number int,
        line_category string, line_type string, line_kind string, status string, item_id bigint,
        ordered_item string, warehouse string, uom string, quantity int, unit_price decimal(18,4),
        unit_list_price decimal(18,2), price_list string, pricing_date date,
        seat_priced_flag string, ato_flag string, auto_register_flag string,
        special_price_number string, top_model_line_id bigint, link_to_line_id bigint,
        service_ref_type string, service_ref_line_id bigint, service_start date, service_end date,
        alt_start_text string, alt_end_text string, auto_start_text string,
        shipped_at timestamp_ntz, return_of_line_id bigint, return_serials array<string>,
        return_contract string, queue_flag string, invoice_flag string, queued_at timestamp_ntz
    """,
    "order_units": """
        unit_row_id bigint, batch_id bigint, line_id bigint, order_number bigint,
        parent_flag string, account_id bigint, item_id bigint, po_number string, booked_date date,
        ship_date date, status string, quantity int, unit_price decimal(18,2),
        list_price decimal(18,2), ext_price decimal(18,2), cost_amount decimal(18,4),
        serial_number string, contract_number string, rule_start date, rule_end date,
        channel_flag string, coterm_flag string, non_serial_flag string, order_class string,
        line_source string, grace_days int, sent_flag string, invoice_id bigint,
        billed_amount decimal(18,2), return_invoice_id bigint, rebate_invoice_id bigint
    """,
    "invoice_lines": """
        invoice_line_id bigint, invoice_id bigint, invoice_number string, trx_class string,
        trx_type string, origin string, line_type string, invoice_date date, due_date date,
        account_id bigint, bill_site_id bigint, ship_site_id bigint, currency string,
        order_number bigint, order_line_id bigint, item_id bigint, description string,
        quantity int, unit_list_price decimal(18,2), amount decimal(18,2), revenue_account string,
        reason_code string, credited_invoice_id bigint, claim_program string, claim_doc string,
        claim_unit_ref string, queue_flag string
    """,
    "stock_moves": """
        move_id bigint, source_code string, moved_at timestamp_ntz, line_id bigint, item_id bigint,
        warehouse string, quantity int, unit_cost decimal(18,4), from_serial string,
        to_serial string, party_id bigint, transfer_type string, reason_code string,
        stock_ref string, invoice_number string, po_number string, price_text string
    """,
    "install_base": """
        record_id bigint, instance_id bigint, instance_status string, item_id bigint,
        serial_number string, sold_line_id bigint, license_number string, contract_number string,
        contract_status string, cover_status string, party_id bigint, service_line_id bigint,
        service_item_id bigint, start_date date, end_date date, rule_start_text string,
        rule_end_text string, registered_text string, auto_start_text string
    """,
    "release_holds": """
        hold_id bigint, event_type string, module_code string, data_source string,
        order_number bigint, line_id bigint, unit_row_id bigint, invoice_id bigint,
        contract_number string, serial_number string, service_type string, support_type string,
        deferred_amount decimal(18,2), contingency_code int, contingency_flag string
    """,
    "inbound_feed": """
        message_id bigint, kind string, received_at timestamp_ntz, event_at timestamp_ntz,
        status string, contract_number string, order_number bigint, invoice_id bigint,
        receipt_id bigint, amount decimal(18,2)
    """,
    "pos_rows": """
        record_id bigint, batch_number bigint, file_path string, line_no int, line_text string,
        loaded_at timestamp_ntz, loaded_by string
    """,
    "resale_lines": """
        resale_line_id bigint, resale_batch_id bigint, status string, account_id bigint,
        item_id bigint, item_number string, serial_number string, po_number string, quantity int,
        sale_date date, selling_price decimal(18,2), reseller_name string, end_customer string,
        link_doc string, link_ref string, link_message string
    """,
    "products": """
        item_id bigint, item_number string, description string, item_type string,
        contract_item_type string, serial_control int, product_line string,
        product_category string, product_family string, product_class string,
        product_group string, fair_value_basis string, sales_account string, cost_account string,
        fifo_cost decimal(18,4),
        prices array<struct<price_list: string, price: decimal(18,2), start_date: date, end_date: date>>
    """,
    "customer_sites": """
        site_use_id bigint, site_use_code string, primary_flag string, account_id bigint,
        account_number string, party_id bigint, party_name string, sales_channel string,
        customer_class string, prepay_flag string, country string, state string, city string,
        postal_code string, territory string, sales_area string
    """,
    "lookup_values": """
        lookup_type string, lookup_code string, meaning string, tag string, attribute1 string,
        attribute2 string, number1 int, rate decimal(18,6), enabled_flag string, start_date date,
        end_date date
    """,
    "line_details": """
        line_id bigint, sales_rep_id bigint, salesrep_name string, business_unit string,
        shipping_terms string, order_status string, sort_order string,
        adjustments array<struct<context: string, opportunity: string>>
    """,
    "stored_credits": """
        credit_row_id bigint, credit_kind string, invoice_line_id bigint, unit_row_id bigint,
        line_id bigint, invoice_id bigint, amount decimal(18,2)
    """,
    "opening_details": "move_id bigint, order_ref string, contract_number string, end_customer string",
    "feed_settings": """
        setting_type string, setting_code string, account string, priority int, element_type string,
        small_office_type string, reporting_family string
    """,
}

# Master data: the only tables that do not grow with the number of orders.
MASTER_TABLES = ("products", "customer_sites", "lookup_values", "feed_settings")

# These tables only enrich the feed and reports. Any that are missing are read as empty.
OPTIONAL_TABLES = ("line_details", "stored_credits", "opening_details", "feed_settings")
