SELECT * FROM experiment_assignments
