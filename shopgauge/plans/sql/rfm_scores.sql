SELECT * FROM l_rfm_scores
