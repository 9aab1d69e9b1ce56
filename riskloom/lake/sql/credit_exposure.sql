-- uses: typed_financials
SELECT
    customer_id, snapshot_date,
    list_sum([num_bank_accounts, num_credit_card, num_of_loan])::BIGINT AS num_fin_pdts,
    CASE WHEN items > 0 THEN num_of_loan::DOUBLE / items END AS loans_per_credit_item,
    delay_from_due_date::BIGINT * num_of_loan AS loan_extent
FROM (SELECT *, list_sum([num_bank_accounts, num_credit_card])::BIGINT AS items FROM typed_financials)
