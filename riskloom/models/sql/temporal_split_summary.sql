SELECT
    window_mode, split, start_date::DATE AS start_date, end_date::DATE AS end_date,
    count(label) AS loan_count, count(*) FILTER (label = 1) AS default_count, avg(label) AS default_rate
FROM (VALUES
    ('absolute', 'train', '2023-01-01', '2023-12-01'), ('absolute', 'validation', '2024-01-01', '2024-02-01'),
    ('absolute', 'test', '2024-03-01', '2024-04-01'), ('absolute', 'oot', '2024-05-01', '2024-05-01'),
    ('relative', 'train', '2023-07-01', '2024-06-01'), ('relative', 'validation', '2024-07-01', '2024-09-01'),
    ('relative', 'test', '2024-10-01', '2024-11-01'), ('relative', 'oot', '2024-12-01', '2024-12-01')
) AS windows(window_mode, split, start_date, end_date)
LEFT JOIN labelled_loans ON prediction_date BETWEEN start_date::DATE AND end_date::DATE
GROUP BY 1, 2, 3, 4
