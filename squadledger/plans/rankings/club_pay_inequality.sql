WITH placed AS (
    SELECT club, salary::DECIMAL(28, 2) AS salary,
           row_number() OVER (PARTITION BY club ORDER BY salary) AS place,
           count(*) OVER (PARTITION BY club) AS n_rows
    FROM roster
    WHERE club IS NOT NULL AND salary > 0
)
SELECT club, n_rows,
       sum(salary)::DECIMAL(28, 2) AS payroll,
       sum(salary * (2 * place - n_rows - 1))::DOUBLE / payroll::DOUBLE / n_rows AS gini,
       max(salary)::DOUBLE / payroll::DOUBLE AS top_salary_share
FROM placed
GROUP BY club, n_rows
