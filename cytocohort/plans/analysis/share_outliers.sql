SELECT sample, population, arm AS response, percentage,
       if(percentage > high_fence, 'high', 'low') AS side,
       if(percentage > high_fence, high_fence, low_fence) AS fence
FROM ($fenced_shares)
WHERE percentage < low_fence OR percentage > high_fence
