-- Template, maintenance and infrastructure clusters.
SELECT unnest(['Compute', 'KC2', 'LSSSA2', 'Maint temp', 'Maintenance02', 'Maintenance101', 'Maintenance102',
               'NSX', 'Templates', 'templates', 'VIO']) AS base_name
