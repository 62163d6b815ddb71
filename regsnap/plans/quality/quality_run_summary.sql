SELECT run_id, min(detected_at) AS started_at, count(*) AS tests,
       count(DISTINCT model_name) AS models,
       count(*) FILTER (status = 'pass') AS passed,
       count(*) FILTER (status = 'warn') AS warned,
       count(*) FILTER (status = 'fail') AS failed,
       count(*) FILTER (status = 'error') AS errored,
       tests - passed - warned - failed - errored AS skipped,
       CASE WHEN failed + errored > 0 THEN 'fail' WHEN warned > 0 THEN 'warn' ELSE 'pass' END
           AS outcome
FROM (SELECT DISTINCT * FROM test_results)
GROUP BY run_id
