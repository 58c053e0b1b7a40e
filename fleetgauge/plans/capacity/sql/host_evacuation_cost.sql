WITH members AS (
    SELECT cluster AS cluster_name, fullname, floor(1024 * max(memorysize))::BIGINT AS installed_mb
    FROM host_hw
    WHERE cluster IS NOT NULL AND fullname IS NOT NULL
    GROUP BY ALL
), loads AS (
    SELECT cluster_name, fullname, installed_mb, count(vmuuid) AS vms,
           count(vmuuid) - count(*) FILTER (memorymb > 0) AS unsized_vms,
           sum(greatest(vcpus, 0))::BIGINT AS vcpus, sum(greatest(memorymb, 0))::BIGINT AS evacuation_mb
    FROM members
    LEFT JOIN (SELECT DISTINCT vmuuid, esxihost AS fullname FROM vm_inv WHERE isactive = 1) USING (fullname)
    LEFT JOIN vm_sizing USING (vmuuid)
    GROUP BY ALL
), rooms AS (
    SELECT *, greatest(installed_mb - evacuation_mb, 0) AS own_room,
           (sum(own_room) OVER cluster - own_room)::BIGINT AS room_mb, sum(unsized_vms) OVER cluster AS doubts
    FROM loads
    WINDOW cluster AS (PARTITION BY cluster_name)
)
SELECT cluster_name, fullname, vms, unsized_vms, vcpus, evacuation_mb, room_mb,
       CASE WHEN vms = 0 THEN true WHEN evacuation_mb > room_mb THEN false WHEN doubts = 0 THEN true END AS absorbed
FROM rooms
