SELECT cluster, vcenter, evcmodecluster, count(DISTINCT fullname) AS hosts
FROM unique_placements
WHERE vcenter IS NOT NULL AND evcmodecluster IS NOT NULL
GROUP BY ALL
