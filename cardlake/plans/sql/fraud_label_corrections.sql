SELECT if(first_yes >= first_no, 'Yes', 'No') AS corrected_to,
       abs(date_diff('second', first_no, first_yes)) // 86400 AS days_waited,
       count(*) AS transaction_count, sum(amount) AS total_amount
FROM distinct_transactions WHERE first_yes IS NOT NULL AND first_no IS NOT NULL
GROUP BY corrected_to, days_waited
