-- Every prediction of a labelled loan.
-- uses: monthly_scores
SELECT p.*, label, age, occupation FROM monthly_scores p JOIN labelled_loans USING (loan_id)
