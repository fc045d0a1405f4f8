CASE WHEN {{input}} >= 0.08 THEN 'alert' WHEN {{input}} >= 0.03 THEN 'warn' WHEN {{input}} >= 0 THEN 'ok' END
