SELECT * FROM l_rfm_metrics
