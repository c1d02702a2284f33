SELECT count(*) AS checks FROM {{dated_checks}} WHERE in_period
