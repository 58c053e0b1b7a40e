SELECT * FROM host_hw WHERE NOT contains(cluster, 'ESXC')
