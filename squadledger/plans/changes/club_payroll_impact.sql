SELECT club,
       coalesce(sum(own_salary), 0)::DECIMAL(28, 2) AS payroll_before,
       coalesce(sum(salary), 0)::DECIMAL(28, 2) AS payroll_after,
       (payroll_after - payroll_before)::DECIMAL(28, 2) AS payroll_change,
       count(row_id) FILTER (salary IS DISTINCT FROM own_salary) AS n_changed,
       count(*) FILTER (row_id IS NULL) AS n_inserted
FROM merged
GROUP BY club
