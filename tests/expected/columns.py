"""Expected output schema of each report: the column names and types that consumers rely on."""

COLUMNS = {
    "active_eoa_summary": """chain string, eoa string, number_of_transactions bigint,
        first_transaction_time timestamp, last_transaction_time timestamp, total_gas_used bigint,
        total_value_transferred string, average_transaction_value double,
        max_transaction_value string, min_transaction_value string, number_of_unique_to bigint,
        number_of_contracts_created bigint""",
    "address_rank": """chain string, address string, score double, in_degree bigint,
        out_degree bigint""",
    "amm_v2_pools": """chain string, factory string, block_number bigint, timestamp timestamp,
        transaction_hash string, transaction_index bigint, log_index bigint, pool string,
        token0 string, token1 string, pool_index string""",
    "amm_v2_reserves": """chain string, pool string, date date, token0 string, token1 string,
        reserve0 string, reserve1 string, price double""",
    "amm_v2_stats": """chain string, pool string, date date, factory string, token0 string,
        token1 string, swap_count bigint, volume0 string, volume1 string""",
    "amm_v2_swaps": """chain string, pool string, block_number bigint, timestamp timestamp,
        transaction_hash string, transaction_index bigint, log_index bigint, sender string,
        recipient string, amount0_in string, amount1_in string, amount0_out string,
        amount1_out string""",
    "amm_v3_candles": """chain string, pool string, hour_start timestamp, open_price double,
        high_price double, low_price double, close_price double, swap_count bigint, close_tick int,
        close_liquidity string""",
    "amm_v3_pool_registry": """chain string, pool string, factory string, token0 string,
        token1 string, fee string, tick_spacing int, status string""",
    "amm_v3_pools": "chain string, pool string, token0 string, token1 string",
    "amm_v3_stats": """chain string, pool string, date date, swap_count bigint, volume0 string,
        volume1 string""",
    "amm_v3_swaps": """chain string, pool string, block_number bigint, timestamp timestamp,
        transaction_hash string, transaction_index bigint, log_index bigint, sender string,
        recipient string, amount0 string, amount1 string, sqrt_price_x96 string, liquidity string,
        tick int""",
    "approx_active_senders": """chain string, date date, senders_1d bigint, senders_7d bigint,
        senders_30d bigint""",
    "approx_hot_contracts": """chain string, address string, hot_rank int, estimated_senders bigint,
        transaction_count bigint""",
    "arbitrage_transactions": """chain string, transaction_hash string, trader string, token string,
        hop_count int, route string, gross_profit string""",
    "backfill_eoa_summary": """chain string, eoa string, number_of_transactions bigint,
        first_transaction_time timestamp, last_transaction_time timestamp, total_gas_used bigint,
        total_value_transferred string, average_transaction_value double,
        max_transaction_value string, min_transaction_value string, number_of_unique_to bigint,
        number_of_contracts_created bigint, backfilled_transactions bigint""",
    "backfill_erc20_balances": """chain string, contract string, address string,
        backfilled_balance string, balance string""",
    "backfill_then_follow": """chain string, table_name string, item string, value_before string,
        value_after string""",
    "block_fees": """chain string, block_number bigint, author string, transaction_count bigint,
        fees string, burned_fees string, author_income string, median_gas_price decimal(20,0)""",
    "block_gaps": """chain string, first_block bigint, last_block bigint, problem string,
        block_count bigint""",
    "contract_code_families": """chain string, code_hash string, contract_count bigint,
        deployer_count bigint, factory_count bigint, first_created timestamp,
        transaction_count bigint, used_contracts bigint""",
    "contract_gas_by_method": """chain string, address string, selector string, call_count bigint,
        caller_count bigint, total_gas_used bigint, max_gas_used bigint, gas_share double""",
    "contract_lineage": """chain string, contract_address string, root_contract string,
        origin string, depth int, descendant_count bigint""",
    "cross_chain_senders": """eoa string, chain_count int, transaction_count bigint,
        chain_order string, main_chain string, first_transaction_time timestamp""",
    "daily_chain_activity": """chain string, date date, transaction_count bigint,
        failed_count bigint, active_senders bigint, new_senders bigint, contracts_created bigint,
        gas_used bigint, fees string""",
    "decode_event_fields": """chain string, block_number bigint, log_index bigint,
        event_name string, field_name string, field_value string""",
    "dex_trades": """chain string, block_number bigint, timestamp timestamp,
        transaction_hash string, transaction_index bigint, log_index bigint, version int,
        pool string, trader string, zero_for_one boolean, token_in string, token_out string,
        amount_in string, amount_out string""",
    "discover_new_keys": "chain string, dimension string, address string, first_block bigint",
    "entity_flows": """chain string, week_start date, from_entity_id bigint, to_entity_id bigint,
        from_entity string, to_entity string, transfer_count bigint, total_value string""",
    "erc1155_balances": """chain string, contract string, token_id string, address string,
        balance string""",
    "erc1155_batch_transfers": """chain string, contract string, block_number bigint,
        log_index bigint, batch_index int, operator string, from_address string, to_address string,
        token_id string, value string""",
    "erc1155_transfers": """chain string, contract string, block_number bigint, timestamp timestamp,
        transaction_hash string, transaction_index bigint, log_index bigint, operator string,
        from_address string, to_address string, token_id string, value string""",
    "erc20_allowances": """chain string, contract string, owner string, spender string,
        approved_at timestamp, allowance string, is_unlimited boolean, exposure string""",
    "erc20_balance_history": """chain string, contract string, address string, block_number bigint,
        net_change string, balance string""",
    "erc20_balances": "chain string, contract string, address string, balance string",
    "erc20_daily_stats": """chain string, contract string, date date, transfer_count bigint,
        volume string, holder_count bigint, holders_gained bigint, holders_lost bigint""",
    "erc20_meta": "chain string, contract string, name string, symbol string, decimals smallint",
    "erc20_token_summary": """chain string, contract string, symbol string, decimals smallint,
        transfer_count bigint, holder_count bigint, minted string, burned string, supply string,
        supply_units double""",
    "erc20_top_holders": """chain string, contract string, holder_rank int, address string,
        balance string, share double""",
    "erc20_transfers": """chain string, contract string, block_number bigint, timestamp timestamp,
        transaction_hash string, transaction_index bigint, log_index bigint, from_address string,
        to_address string, value string""",
    "erc721_collection_stats": """chain string, contract string, name string, transfer_count bigint,
        mint_count bigint, burn_count bigint, live_tokens bigint, owner_count bigint,
        largest_holding bigint""",
    "erc721_meta": "chain string, contract string, name string, symbol string",
    "erc721_ownership_history": """chain string, contract string, token_id string, owner string,
        block_number bigint, log_index bigint, held_from timestamp, held_until timestamp,
        is_current boolean""",
    "erc721_sales": """chain string, contract string, token_id string, block_number bigint,
        timestamp timestamp, log_index bigint, seller string, buyer string, bundle_size bigint,
        proceeds string, price double""",
    "erc721_transfers": """chain string, contract string, block_number bigint, timestamp timestamp,
        transaction_hash string, transaction_index bigint, log_index bigint, from_address string,
        to_address string, token_id string""",
    "event_catalog": """chain string, topic0 string, topic_count int, log_count bigint,
        emitter_count bigint, min_data_bytes int, max_data_bytes int, ragged_logs bigint,
        top_emitter string""",
    "extract_audit": """chain string, dataset string, row_count bigint, repeated_rows bigint,
        first_block bigint, last_block bigint, without_block bigint, without_transaction bigint,
        of_failed_transaction bigint, invalid_amounts bigint""",
    "extract_blocks": """chain string, block_number bigint, timestamp bigint, block_hash string,
        author string, gas_used bigint, base_fee_per_gas decimal(20,0), extra_data string""",
    "extract_contracts": """chain string, block_number bigint, transaction_hash string,
        create_index bigint, contract_address string, deployer string, factory string,
        init_code string, code string, init_code_hash string, n_init_code_bytes bigint,
        n_code_bytes bigint, code_hash string""",
    "extract_logs": """chain string, block_number bigint, timestamp bigint, transaction_hash string,
        transaction_index bigint, log_index bigint, address string, topic0 string, topic1 string,
        topic2 string, topic3 string, data string""",
    "extract_native_transfers": """chain string, block_number bigint, transaction_hash string,
        transaction_index bigint, transfer_index bigint, from_address string, to_address string,
        value_string string""",
    "extract_transactions": """chain string, block_number bigint, timestamp bigint,
        transaction_hash string, transaction_index bigint, nonce bigint, from_address string,
        to_address string, contract_address string, value_string string, input string,
        gas_limit bigint, gas_used bigint, gas_price decimal(20,0), transaction_type bigint,
        max_priority_fee_per_gas decimal(20,0), max_fee_per_gas decimal(20,0), n_input_bytes bigint,
        n_input_zero_bytes bigint, n_input_nonzero_bytes bigint""",
    "fund_tracing": """chain string, address string, hops int, first_block bigint,
        is_exchange boolean""",
    "funding_clusters": "chain string, address string, cluster_id string, cluster_size bigint",
    "gas_price_quantiles": """chain string, date date, transaction_count bigint, p10 double,
        p50 double, p90 double, p99 double, max_gas_price decimal(20,0)""",
    "gas_used_model": """chain string, transaction_hash string, gas_used bigint,
        predicted_gas double""",
    "hot_contracts": """chain string, address string, entity string, label string,
        deployment_timestamp timestamp, transaction_count bigint, unique_senders_count bigint,
        is_erc20 boolean, erc20_name string""",
    "hot_contracts_history": """chain string, date date, hot_rank int, address string,
        unique_senders_count bigint, transaction_count bigint, previous_rank int""",
    "incremental_ingest": """chain string, dataset string, run int, from_block bigint,
        to_block bigint, rows_added bigint, rows_stored bigint""",
    "ingest_blocks": """chain string, block_number bigint, timestamp timestamp, block_hash string,
        author string, gas_used bigint, base_fee_per_gas decimal(20,0), extra_data string""",
    "ingest_contracts": """chain string, block_number bigint, timestamp timestamp,
        transaction_hash string, create_index bigint, contract_address string, deployer string,
        factory string, init_code string, code string, init_code_hash string,
        n_init_code_bytes bigint, n_code_bytes bigint, code_hash string""",
    "ingest_logs": """chain string, block_number bigint, timestamp timestamp,
        transaction_hash string, transaction_index bigint, log_index bigint, address string,
        topic0 string, topic1 string, topic2 string, topic3 string, data string""",
    "ingest_native_transfers": """chain string, block_number bigint, timestamp timestamp,
        transaction_hash string, transaction_index bigint, transfer_index bigint,
        from_address string, to_address string, value string""",
    "ingest_transactions": """chain string, block_number bigint, timestamp timestamp,
        transaction_hash string, transaction_index bigint, nonce bigint, from_address string,
        to_address string, contract_address string, value string, input string, gas_limit bigint,
        gas_used bigint, gas_price decimal(20,0), transaction_type bigint,
        max_priority_fee_per_gas decimal(20,0), max_fee_per_gas decimal(20,0), success boolean,
        n_input_bytes bigint, n_input_zero_bytes bigint, n_input_nonzero_bytes bigint""",
    "label_addresses": """chain string, address string, sent_count bigint, received_count bigint,
        label string, entity_id bigint, entity string""",
    "live_node_sync": "chain string, run int, table_name string, row_count bigint, waiting bigint",
    "merge_partials": """chain string, contract string, address string, partial_rows bigint,
        balance string""",
    "native_net_flows": """chain string, address string, received_count bigint, sent_count bigint,
        received string, sent string, net_flow string, counterparties bigint""",
    "nonce_gaps": """chain string, sender string, first_nonce bigint, last_nonce bigint,
        missing_transactions bigint""",
    "publish_databases": """database_name string, table_name string, row_count bigint,
        first_block bigint, last_block bigint, transaction_total bigint""",
    "quarantined_amounts": """chain string, dataset string, block_number bigint, position bigint,
        transaction_hash string, value_string string""",
    "recent_deployments": "chain string, address string, deployment_timestamp timestamp",
    "recipient_activity": """chain string, address string, deployment_timestamp timestamp,
        transaction_count bigint, unique_senders_count bigint, is_erc20 boolean,
        erc20_name string""",
    "refresh_chains": "chain string, layer string, table_name string, row_count bigint",
    "refresh_derived_tables": """chain string, run int, family string, table_name string,
        row_count bigint""",
    "sandwich_swaps": """chain string, block_number bigint, front_log_index bigint,
        back_log_index bigint, pool string, attacker string, victim_trades bigint,
        gross_profit string""",
    "sender_category_model": """address string, split string, known_category string,
        transaction_count bigint, predicted_category string, confidence double""",
    "sender_retention": """chain string, cohort_week date, week_offset int, cohort_size bigint,
        active_senders bigint, retention double""",
    "sender_segments": """chain string, eoa string, transaction_count bigint,
        distinct_recipients bigint, active_days bigint, mean_gas_used double,
        mean_input_bytes double, segment int""",
    "stream_amm_v3_stats": """chain string, pool string, date date, swap_count bigint,
        volume0 string, volume1 string""",
    "stream_decode_events": """chain string, table_name string, emitter string, block_number bigint,
        log_index bigint, decoded string""",
    "stream_eoa_summary": """chain string, eoa string, number_of_transactions bigint,
        first_transaction_time timestamp, last_transaction_time timestamp, total_gas_used bigint,
        total_value_transferred string, average_transaction_value double,
        max_transaction_value string, min_transaction_value string, number_of_unique_to bigint,
        number_of_contracts_created bigint""",
    "stream_erc20_balances": "chain string, contract string, address string, balance string",
    "stream_erc721_owners": """chain string, contract string, token_id string, owner string,
        block_number bigint, log_index bigint""",
    "stream_native_transfers": """chain string, block_number bigint, timestamp timestamp,
        transaction_hash string, transaction_index bigint, transfer_index bigint,
        from_address string, to_address string, value string""",
    "swap_anomalies": """chain string, pool string, version int, token0 string, token1 string,
        date date, trade_count bigint, trader_count bigint, most_reversals bigint,
        longest_push bigint, volume0 double, wash_share double, price_swing double,
        price_move double, volume_score double, wash_score double, swing_score double,
        wash_trading boolean, price_manipulation boolean""",
    "token_audience_groups": """chain string, contract string, audience_size bigint,
        representative string""",
    "token_audience_overlap": """chain string, contract_a string, contract_b string,
        shared_count bigint, similarity double""",
    "token_impersonators": """chain string, contract string, symbol string, holder_count bigint,
        original_contract string, original_holder_count bigint""",
    "token_prices_daily": "chain string, token string, date date, trade_count bigint, price double",
    "token_routes": "chain string, token string, hops int, next_token string, next_pool string",
    "trader_profits": """chain string, trader string, token string, trade_count bigint,
        matched_amount string, unmatched_amount string, open_amount string, realised_cost double,
        realised_profit double, open_cost double""",
    "transfer_legs": """chain string, contract string, address string, block_number bigint,
        timestamp timestamp, log_index bigint, side string, counterparty string, value string""",
    "transfer_values_asof": """chain string, block_number bigint, log_index bigint, contract string,
        price double, price_block bigint, native_value double""",
    "unanswered_blocks": "chain string, first_block bigint, last_block bigint, block_count bigint",
    "wallet_portfolios": """chain string, address string, token_count bigint,
        priced_token_count bigint, native_value double""",
    "wrapped_native_events": """chain string, contract string, block_number bigint,
        timestamp timestamp, transaction_hash string, transaction_index bigint, log_index bigint,
        is_deposit boolean, owner string, value string""",
    "wrapped_native_reconciliation": """chain string, date date, deposited string, withdrawn string,
        native_in string, native_out string, difference string, running_difference string""",
}
