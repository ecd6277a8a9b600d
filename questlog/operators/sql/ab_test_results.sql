SELECT * FROM ab_test_results
