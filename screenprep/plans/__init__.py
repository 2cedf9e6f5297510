"""Plans: the jobs' DataFrame logic, built from the operators."""
