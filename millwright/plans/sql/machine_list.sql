SELECT DISTINCT machine FROM joblog ORDER BY machine NULLS FIRST
