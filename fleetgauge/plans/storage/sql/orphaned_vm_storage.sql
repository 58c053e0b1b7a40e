SELECT server, count(*) AS allocations, coalesce(sum(vmallocatedtb), 0) AS allocated_tb,
       if(lower(server) IN (SELECT vm_name FROM mapped_vms), 'wrong_case', 'unknown_vm') AS finding
FROM vm_storage
ANTI JOIN mapped_vms ON vm_name = server
GROUP BY server
