"""Record schemas for all paginated tables, using the field names and types of each service's public API.

Timestamps keep their source format. Objects with customer-defined keys are string maps, and objects whose
structure depends on another field are JSON strings. Undeclared fields are preserved in ``other_fields``.
"""

_STRING_MAP_TYPE = "map<string, string>"

_USER_TYPE = "struct<login: string, id: bigint, type: string, site_admin: boolean>"
_LABELS_TYPE = (
    "array<struct<id: bigint, name: string, color: string, default: boolean>>"
)
_BRANCH_TYPE = "struct<ref: string, sha: string>"
_SIGNATURE_TYPE = "struct<name: string, email: string, date: string>"
_PERMISSIONS_TYPE = "struct<admin: boolean, push: boolean, pull: boolean>"
_MEMBER_FIELDS = "id bigint, login string, type string, site_admin boolean"
_THREAD_FIELDS = f"""id bigint, number bigint, title string, body string, state string, user {_USER_TYPE},
    assignees array<{_USER_TYPE}>, labels {_LABELS_TYPE}, milestone struct<id: bigint, title: string, state: string>,
    html_url string, created_at string, updated_at string, closed_at string"""

CODE_SCHEMAS = {
    "issues": f"{_THREAD_FIELDS}, node_id string, locked boolean, comments bigint, reactions {_STRING_MAP_TYPE}",
    "pulls": f"{_THREAD_FIELDS}, draft boolean, base {_BRANCH_TYPE}, head {_BRANCH_TYPE}, merged_at string",
    "comments": f"""id bigint, issue_url string, body string, user {_USER_TYPE}, author_association string,
        created_at string, updated_at string""",
    "commits": f"""sha string, commit struct<message: string, author: {_SIGNATURE_TYPE}, committer: {_SIGNATURE_TYPE}>,
        author {_USER_TYPE}, parents array<struct<sha: string>>""",
    "reviews": f"id bigint, state string, body string, user {_USER_TYPE}, commit_id string, submitted_at string",
    "assignees": _MEMBER_FIELDS,
    "collaborators": f"{_MEMBER_FIELDS}, permissions {_PERMISSIONS_TYPE}",
    "branches": "name string, commit struct<sha: string>, protected boolean",
    "repositories": f"""id bigint, name string, full_name string, private boolean, owner {_USER_TYPE}, description string,
        created_at string, stargazers_count bigint, topics array<string>, permissions {_PERMISSIONS_TYPE},
        license struct<key: string, name: string>""",
    "users": f"{_MEMBER_FIELDS}, name string, email string, location string, created_at string",
    "organizations": "id bigint, login string, description string",
    "teams": "id bigint, name string, slug string, privacy string, organization struct<id: bigint, login: string>",
}

_ADDRESS_TYPE = "struct<line1: string, line2: string, city: string, postal_code: string, country: string>"
_BILLING_TYPE = f"struct<name: string, email: string, address: {_ADDRESS_TYPE}>"
_CARD_TYPE = "struct<brand: string, country: string, last4: string>"
_PERIOD_TYPE = "struct<start: bigint, end: bigint>"
_OBJECT_FIELDS = (
    f"id string, object string, created bigint, metadata {_STRING_MAP_TYPE}"
)
_PAYMENT_FIELDS = f"{_OBJECT_FIELDS}, amount bigint, currency string, status string"

PAYMENTS_SCHEMAS = {
    "customers": f"""{_OBJECT_FIELDS}, email string, name string, address {_ADDRESS_TYPE}, balance bigint, currency string,
        delinquent boolean, deleted boolean""",
    "charges": f"""{_PAYMENT_FIELDS}, amount_refunded bigint, paid boolean, customer string, failure_code string,
        billing_details {_BILLING_TYPE}, payment_method_details string, outcome struct<type: string, risk_score: bigint>""",
    "payment_intents": f"{_PAYMENT_FIELDS}, customer string, payment_method_options {_STRING_MAP_TYPE}",
    "subscriptions": f"""{_OBJECT_FIELDS}, customer string, status string, current_period_start bigint,
        current_period_end bigint, cancel_at_period_end boolean,
        items struct<data: array<struct<id: string, quantity: bigint, price: string>>>""",
    "invoices": f"""{_OBJECT_FIELDS}, customer string, currency string, status string, total bigint,
        lines struct<has_more: boolean, total_count: bigint,
            data: array<struct<id: string, description: string, amount: bigint, quantity: bigint, period: {_PERIOD_TYPE}>>
        >""",
    "products": f"{_OBJECT_FIELDS}, name string, active boolean, images array<string>, deleted boolean",
    "prices": f"""{_OBJECT_FIELDS}, product string, unit_amount bigint, currency string,
        recurring struct<interval: string, interval_count: bigint>""",
    "refunds": f"{_PAYMENT_FIELDS}, charge string, reason string",
    "disputes": f"{_PAYMENT_FIELDS}, charge string, reason string, evidence {_STRING_MAP_TYPE}",
    "payment_methods": f"{_OBJECT_FIELDS}, type string, customer string, card {_CARD_TYPE}, billing_details {_BILLING_TYPE}",
    "balance_transactions": f"""{_PAYMENT_FIELDS}, fee bigint, net bigint, exchange_rate double,
        fee_details array<struct<amount: bigint, type: string>>""",
    "payouts": f"{_PAYMENT_FIELDS}, arrival_date bigint, method string",
    "invoice_items": f"""{_OBJECT_FIELDS}, amount bigint, currency string, quantity bigint, description string,
        period {_PERIOD_TYPE}""",
    "plans": f"""{_OBJECT_FIELDS}, amount bigint, currency string, interval string, interval_count bigint, nickname string,
        deleted boolean""",
    "events": "id string, object string, created bigint, type string, data struct<object: string>",
    "coupons": f"{_OBJECT_FIELDS}, name string, percent_off double, amount_off bigint, valid boolean, deleted boolean",
}

_NAMED_ENTITY_FIELDS = "id bigint, name string, created_at string, updated_at string"

DESK_SCHEMAS = {
    "users": f"{_NAMED_ENTITY_FIELDS}, email string, role string, active boolean, organization_id bigint, user_fields {_STRING_MAP_TYPE}",
    "organizations": f"{_NAMED_ENTITY_FIELDS}, domain_names array<string>, tags array<string>, organization_fields {_STRING_MAP_TYPE}",
    "articles": """id bigint, title string, body string, draft boolean, vote_sum bigint, created_at string,
        updated_at string""",
    "topics": f"{_NAMED_ENTITY_FIELDS}, description string, position bigint, follower_count bigint",
    "brands": f"{_NAMED_ENTITY_FIELDS}, subdomain string, active boolean, ticket_form_ids array<bigint>",
    "groups": f"{_NAMED_ENTITY_FIELDS}, description string, deleted boolean, is_public boolean",
}

PEOPLE_SCHEMAS = {
    "profiles": f"`$distinct_id` string, `$properties` {_STRING_MAP_TYPE}",
    "cohorts": "id bigint, name string, description string, count bigint, is_visible boolean, created string",
}

EXAMPLE_SCHEMAS = {
    "my_table": "id bigint, name string",
    "your_table": "key string, value string",
}

SCHEMAS_BY_SOURCE = {
    "code": CODE_SCHEMAS,
    "payments": PAYMENTS_SCHEMAS,
    "desk": DESK_SCHEMAS,
    "people": PEOPLE_SCHEMAS,
    "example": EXAMPLE_SCHEMAS,
}
