WITH spellings AS (
    SELECT column_name, spelling, count(*) AS lines, sum(total_amount) AS revenue
    FROM clean_sales UNPIVOT (spelling FOR column_name IN (region, category))
    GROUP BY ALL
)
SELECT column_name, spelling, first_value(spelling) OVER alike AS usual_spelling, lines, revenue
FROM spellings
WINDOW alike AS (PARTITION BY column_name, lower(trim(spelling, ' ')) ORDER BY lines DESC, spelling)
QUALIFY spelling <> usual_spelling
