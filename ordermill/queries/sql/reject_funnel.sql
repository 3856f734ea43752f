WITH steps AS (
    SELECT step::INT AS step, outcome
    FROM unnest([
        'missing_order_id', 'missing_customer_id', 'bad_date', 'bad_amount', 'amount_not_positive',
        'bad_status', 'duplicate', 'kept'
    ]) WITH ORDINALITY AS named(outcome, step)
),
marks AS (
    SELECT
        outcome,
        list_filter([
            if(order_id IS NULL, 'missing_order_id', NULL),
            if(customer_id IS NULL, 'missing_customer_id', NULL),
            if(order_date IS NULL, 'bad_date', NULL),
            if(amount IS NULL, 'bad_amount', NULL),
            if(amount <= 0, 'amount_not_positive', NULL),
            if(status IN ('PAID', 'SHIPPED'), NULL, 'bad_status'),
            if(reason IS NULL, outcome, NULL)
        ], lambda mark: mark IS NOT NULL) AS marks
    FROM outcomes
)
SELECT
    step,
    outcome,
    (SELECT count(*) FROM marks WHERE marks.outcome = steps.outcome) AS first_rows,
    (SELECT count(*) FROM marks WHERE list_contains(marks, steps.outcome)) AS any_rows,
    (SELECT count(*) FROM marks WHERE marks = [steps.outcome]) AS only_rows
FROM steps
