SELECT customer_id, max(n.value) FILTER (n.field = 'surname') AS surname,
       max(n.value) FILTER (n.field = 'name') AS first_name, max(n.value) FILTER (n.field = 'patronymic') AS patronymic
FROM (SELECT DISTINCT customer_id FROM subscriptions WHERE customer_id IS NOT NULL)
LEFT JOIN (SELECT * FROM (SELECT customer_id, unnest(names) AS n FROM subscriptions) WHERE n.lang = 1 AND n.value <> '')
     USING (customer_id)
GROUP BY customer_id
