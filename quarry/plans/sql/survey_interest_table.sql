WITH valid AS (
  SELECT respondent_id, topic, lower(trim(answer, E' \t\n\r')) AS answer, answered_at FROM survey_answers
  WHERE lower(trim(answer, E' \t\n\r')) IN ('very interested', 'somewhat interested', 'not interested')),
latest AS (SELECT respondent_id, topic, max_by(answer, {'at': answered_at, 'answer': answer}) AS answer FROM valid GROUP BY ALL),
counts AS (
  SELECT topic, count(l.answer) AS answered, count(*) FILTER (answer = 'very interested') AS very,
         count(*) FILTER (answer = 'somewhat interested') AS somewhat, count(*) FILTER (answer = 'not interested') AS no
  FROM (SELECT DISTINCT topic FROM survey_answers) LEFT JOIN latest l USING (topic) GROUP BY topic),
people AS (SELECT count(DISTINCT respondent_id) AS n FROM survey_answers)
SELECT CAST(row_number() OVER (ORDER BY very DESC, topic) AS INTEGER) AS rank, topic,
       ((very * 20000 + n) // (2 * n)) / 100 AS very_interested,
       ((somewhat * 20000 + n) // (2 * n)) / 100 AS somewhat_interested,
       ((no * 20000 + n) // (2 * n)) / 100 AS not_interested, answered
FROM counts, people
