"""Order schema, table names and model names for the retail jobs."""

ORDER_TYPES = {
    "trnx_id": "string",
    "ip_address": "string",
    "join_key": "string",
    "city": "string",
    "shipping_zipcode": "string",
    "shipping_state": "string",
    "payment_network": "string",
    "payment_type": "string",
    "total_trnx_amount": "double",
    "isfraud": "boolean",
}
ORDER_COLUMNS = list(ORDER_TYPES)
ORDER_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in ORDER_TYPES.items())

ORDERS = "orders"
ORDER_DETAILS = "order_details"
ENRICHED_ORDERS = "enriched_orders"
ENRICHED_ORDERS_PROJECTED = "enriched_orders_projected"
NEW_TRANSACTIONS = "new_transactions"
TRAINING = "order_training"
FOREST_MODEL = "order_fraud_forest"
BOOSTED_TREES_MODEL = "order_fraud_boosted_trees"
TEST_REPORT = "order_fraud_test_report"
IMPORTANCE_REPORT = "order_fraud_importance"
FRAUD_DETECTION = "fraud_detection"
FOREST_DETECTION = "forest_fraud_detection"
BOOSTED_DETECTION = "boosted_fraud_detection"
PROGRESS = "order_run_progress"
