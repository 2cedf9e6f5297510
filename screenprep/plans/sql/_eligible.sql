SELECT DISTINCT dataset FROM experiments
