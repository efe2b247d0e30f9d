WITH orders AS ($stream_upsert_orders)
$daily_figures
